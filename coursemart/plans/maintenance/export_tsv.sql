-- A round trip through text returns the elements as they are.
SELECT * FROM dim_learning_elements

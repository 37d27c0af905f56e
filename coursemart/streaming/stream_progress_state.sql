-- The stream must end in the state that the batch view computes.
SELECT * FROM {{progress_state}}

"""Standard reports, ad hoc analysis and estimates over the full fact table."""

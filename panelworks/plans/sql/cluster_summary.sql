SELECT * FROM standin_summary

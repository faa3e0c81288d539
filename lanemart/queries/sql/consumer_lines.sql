-- uses: retail_lines
-- The consumer lines that reach the fact.
SELECT * FROM retail_lines WHERE feed = 'b2c' AND outcome = 'kept'

-- uses: due_runs
SELECT * EXCLUDE (reached) FROM due_runs WHERE reached IS NULL

-- uses: run_delay_moments
SELECT * EXCLUDE (subject_error, base_error),
    (subject_mean - base_mean) / sqrt(nullif(subject_error + base_error, 0)) AS t_value,
    nullif(subject_error + base_error, 0) ** 2
        / (subject_error ** 2 / (subject_runs - 1) + base_error ** 2 / (base_runs - 1))
        AS degrees_of_freedom
FROM run_delay_moments

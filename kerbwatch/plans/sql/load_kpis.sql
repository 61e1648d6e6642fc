WITH split AS (
    SELECT line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM kpi_lines
)
SELECT f[1] AS report_date, nullif(f[2], '') AS comparison_period, f[3] AS nrd_phase,
    nullif(f[4], '') AS spine, nullif(f[5], '') AS launch_date, f[6] AS metric,
    try_cast(f[7] AS DECIMAL(10, 2)) AS value_2019_baseline,
    try_cast(f[8] AS DECIMAL(10, 2)) AS value_current,
    try_cast(f[9] AS DECIMAL(10, 1)) AS pct_change,
    try_strptime(f[1], '%b-%Y')::DATE AS report_month
FROM split
WHERE len(f) = 9 AND f[3] <> '' AND f[6] <> ''
    AND strftime(report_month, '%b-%Y') = f[1] AND year(report_month) BETWEEN 1900 AND 2999
    AND regexp_full_match(f[7], '(-?[0-9]{1,8}(\.[0-9][0-9]?)?)?')
    AND regexp_full_match(f[8], '(-?[0-9]{1,8}(\.[0-9][0-9]?)?)?')
    AND regexp_full_match(f[9], '(-?[0-9]{1,8}(\.[0-9])?)?')
QUALIFY row_number() OVER (PARTITION BY f[1], f[3], f[6] ORDER BY line_no DESC) = 1

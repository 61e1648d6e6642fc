-- uses: load_kpis
WITH sums AS (
    SELECT report_date, metric, count(*) AS phases,
        sum(value_2019_baseline)::DECIMAL(20, 2) AS baseline_sum,
        sum(value_current)::DECIMAL(20, 2) AS current_sum
    FROM load_kpis
    WHERE metric IN ('boardings_m', 'planned_km_m') AND starts_with(nrd_phase, 'Wave ')
    GROUP BY ALL
)
SELECT sums.*, value_2019_baseline AS published_baseline, value_current AS published_current,
    (baseline_sum - value_2019_baseline)::DECIMAL(20, 2) AS baseline_diff,
    (current_sum - value_current)::DECIMAL(20, 2) AS current_diff
FROM sums LEFT JOIN (SELECT * FROM load_kpis WHERE nrd_phase = 'Combined') USING (report_date, metric)

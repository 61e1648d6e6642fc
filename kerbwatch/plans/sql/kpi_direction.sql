-- uses: kpis_by_operator
WITH gains AS (
    SELECT *, if(metric IN ('km_lost_pct', 'excess_wait_min', 'cost_per_km'),
                 value_2019_baseline - value_current, value_current - value_2019_baseline) AS gain
    FROM kpis_by_operator
)
SELECT report_date, operator, metric, count(*) FILTER (gain > 0) AS improved,
    count(*) FILTER (gain < 0) AS worsened, count(*) FILTER (gain = 0) AS unchanged,
    count(*) FILTER (gain IS NULL) AS unrated,
    CASE WHEN unrated < count(*) THEN worsened + unchanged = 0 END AS all_improved,
    coalesce(list(nrd_phase ORDER BY nrd_phase) FILTER (gain < 0), []) AS worsened_phases
FROM gains GROUP BY report_date, operator, metric

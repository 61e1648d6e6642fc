-- uses: load_kpis
SELECT k.nrd_phase, k.metric, k.report_month, k.value_current, p.report_month AS previous_month,
    k.value_current - p.value_current AS current_change,
    k.value_2019_baseline <> p.value_2019_baseline AS baseline_restated
FROM load_kpis k ASOF LEFT JOIN load_kpis p
    ON p.nrd_phase = k.nrd_phase AND p.metric = k.metric AND k.report_month > p.report_month

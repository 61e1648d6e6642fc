-- uses: load_kpis
SELECT report_date, nrd_phase, metric, coalesce(operator, 'Unknown') AS operator, report_month,
    value_2019_baseline, value_current, pct_change
FROM load_kpis LEFT JOIN phase_map USING (nrd_phase) WHERE starts_with(nrd_phase, 'Wave ')

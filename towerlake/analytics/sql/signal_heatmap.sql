PIVOT (
    SELECT event_date, region, printf('h%02d', event_hour) AS hour_name, avg_signal_strength
    FROM ({{gold_region_hourly_metrics}})
)
ON hour_name IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
)
USING first(avg_signal_strength)
GROUP BY event_date, region

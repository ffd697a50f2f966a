SELECT region, round(sum(total_data_volume_mb), 2) AS volume_7d,
    (rank() OVER (ORDER BY volume_7d DESC))::INT AS volume_rank
FROM ({{gold_region_daily_summary}})
WHERE event_date >= DATE '2024-03-03' - 7
GROUP BY region
ORDER BY volume_7d DESC

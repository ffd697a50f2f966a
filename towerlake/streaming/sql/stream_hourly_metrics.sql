-- However the rows are batched, the stream ends with the batch figures.
{{gold_region_hourly_metrics}}

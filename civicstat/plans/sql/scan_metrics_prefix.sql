-- Store rows of kind 'trend' selected by row-key prefix.
SELECT row_key, kind, family, qualifier, label, value, written_at
FROM metrics_snapshot WHERE kind = 'trend' AND starts_with(row_key, 'trend#')

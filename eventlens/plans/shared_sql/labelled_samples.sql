-- The samples with their labels as sorted text.
SELECT *,
    array_to_string([l.key || '=' || coalesce(l.value, '') FOR l IN list_sort(map_entries(label_map))], ',')
        AS label_text
FROM metric_samples

SELECT service, pod, label_text, sampled_at, sample_value
FROM {{labelled_samples}}
WHERE metric_name = 'consumergroup_lag'
    AND label_map['consumergroup'] = 'store-writers' AND label_map['topic'] = 'shop-events'

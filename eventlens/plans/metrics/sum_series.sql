SELECT * FROM {{bucket_rates}}

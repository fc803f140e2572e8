SELECT * FROM {{delays}}

SELECT min(document_id) AS document_id, user_id, event_type, product_id, time_text, price, count(*) AS copies
FROM event_documents
GROUP BY ALL

-- Each customer's present persona.
SELECT DISTINCT ON (customer_id) customer_id, persona FROM customers ORDER BY updated_at DESC, persona DESC

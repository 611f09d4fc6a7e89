-- The decision that stands for each application.
SELECT DISTINCT ON (application_id) * FROM underwriting_decisions ORDER BY created_at DESC, decision_id DESC

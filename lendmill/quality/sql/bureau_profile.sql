SELECT
    sent.bureau_name, count(*) AS pull_count, min(typed.cibil_score) AS min_score, max(typed.cibil_score) AS max_score,
    count(*) FILTER (sent.cibil_score IS NULL) AS null_scores,
    count(*) FILTER (sent.cibil_score IS NOT NULL AND typed.cibil_score IS NULL) AS rescued_scores
FROM bureau_pulls AS sent JOIN $typed_bureau_pulls AS typed USING (bureau_pull_id)
GROUP BY sent.bureau_name
ORDER BY pull_count DESC

WITH seen AS (
    SELECT DISTINCT ON (run_no, claim_id) *
    FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM claims_history)
    WHERE run_no = 3 OR created_at IS NULL OR created_at < [TIMESTAMP '2025-06-01', TIMESTAMP '2025-06-16'][run_no]
    ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, row_id DESC
),
totals AS (
    SELECT run_no, customer_id, count(*) AS claims, coalesce(sum(claim_amount_requested), 0) AS amount FROM seen GROUP BY ALL
),
previous AS (SELECT run_no + 1 AS run_no, customer_id, claims, amount FROM totals WHERE totals.run_no < 3)
SELECT run_no, customer_id,
    CASE WHEN p.claims IS NULL THEN 'insert' WHEN t.claims IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    coalesce(t.claims, 0) AS total_claims, coalesce(t.amount, 0)::DECIMAL(25, 2) AS total_amount
FROM totals AS t FULL JOIN previous AS p USING (run_no, customer_id)
WHERE t.claims IS DISTINCT FROM p.claims OR t.amount IS DISTINCT FROM p.amount

-- Weighted PageRank after twenty steps over the explicit links between products.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS part
    FROM basket_products a JOIN basket_products b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
),
linked AS MATERIALIZED (SELECT product_id, count(*) AS neighbour_count, count(*) OVER () AS n FROM links GROUP BY 1),
scores AS (
    SELECT 0 AS step, n, product_id, 1 / n AS rank_score FROM linked
    UNION ALL
    SELECT step + 1, n, neighbour, 0.15 / n + 0.85 * sum(rank_score * part)
    FROM scores JOIN links USING (product_id)
    WHERE step < 20
    GROUP BY step, n, neighbour
)
SELECT product_id, neighbour_count, rank_score FROM scores JOIN linked USING (product_id) WHERE step = 20

WITH RECURSIVE titles AS (
    SELECT product AS title, count(*) AS n_offers FROM offer_history WHERE product IS NOT NULL GROUP BY product
),
links AS MATERIALIZED (
    SELECT unnest([title_a, title_b]) AS member, unnest([title_b, title_a]) AS neighbour
    FROM {{approx_similar_titles}}
    WHERE similarity >= 4 / 5
),
reached AS (
    SELECT title, title AS member FROM titles
    UNION
    SELECT title, neighbour FROM reached JOIN links USING (member)
)
SELECT reached.title, first(member ORDER BY n_offers DESC, member) AS group_title, count(*) AS n_titles
FROM reached JOIN titles ON titles.title = reached.member
GROUP BY reached.title

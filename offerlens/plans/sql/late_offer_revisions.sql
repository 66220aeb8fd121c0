WITH offers AS (
    SELECT *, greatest(offer_date, make_timestamp(epoch_us(landed_at))::DATE) AS known_on
    FROM {{named_offers}}
), prices AS (
    SELECT product, offer_date, day, seller, sum(micros) AS total, count(*) AS n
    FROM (SELECT DISTINCT product, offer_date, known_on AS day FROM offers) JOIN offers USING (product, offer_date)
    WHERE known_on <= day
    GROUP BY ALL
), ranks AS (
    SELECT product, offer_date, day, 1 + count(*) FILTER (other.total * ours.n < ours.total * other.n) AS known_rank
    FROM prices AS ours JOIN prices AS other USING (product, offer_date, day)
    WHERE ours.seller = 'Our company'
    GROUP BY ALL
), steps AS (
    SELECT *, day > offer_date AND known_rank IS DISTINCT FROM lag(known_rank) OVER days AS is_revision
    FROM ranks
    WINDOW days AS (PARTITION BY product, offer_date ORDER BY day)
)
SELECT product, offer_date, max(known_rank) FILTER (day = offer_date) AS first_rank,
       arg_max(known_rank, day) AS final_rank, count(*) FILTER (is_revision) AS n_revisions,
       max(day) FILTER (is_revision) AS settled_date
FROM steps
GROUP BY product, offer_date
HAVING n_revisions > 0

-- Pairs of items bought by one member on one day, with their lift over chance.
WITH b AS (SELECT DISTINCT membership_id, trn_date::DATE AS day, item_code FROM trn_details WHERE membership_id IS NOT NULL AND item_code IS NOT NULL),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT membership_id, day FROM b)),
s AS (SELECT item_code, count(*) AS baskets FROM b GROUP BY 1),
p AS (SELECT x.item_code AS item_a, y.item_code AS item_b, count(*) AS together
      FROM b x JOIN b y ON x.membership_id = y.membership_id AND x.day = y.day AND x.item_code < y.item_code GROUP BY ALL)
SELECT item_a, item_b, together, a.baskets AS baskets_a, c.baskets AS baskets_b,
       together * n::DOUBLE / (a.baskets::DOUBLE * c.baskets) AS lift
FROM p JOIN s a ON a.item_code = item_a JOIN s c ON c.item_code = item_b CROSS JOIN n

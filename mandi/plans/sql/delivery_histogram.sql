WITH v AS (SELECT delivery_days::DOUBLE AS x FROM txn_fact WHERE delivery_days IS NOT NULL),
     e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
           FROM v HAVING count(x) > 0),
     w AS (SELECT lo, hi, (hi - lo) / 20 AS width FROM e),
     c AS (SELECT least(floor((v.x - w.lo) / w.width), 20 - 1)::INTEGER AS bin, count(*) AS n
           FROM v, w WHERE v.x IS NOT NULL GROUP BY 1)
SELECT b.bin::INTEGER AS bin, w.lo + b.bin * w.width AS bin_start, w.lo + (b.bin + 1) * w.width AS bin_end,
       coalesce(c.n, 0) AS count
FROM w, (SELECT range::INTEGER AS bin FROM range(20)) b LEFT JOIN c ON c.bin = b.bin

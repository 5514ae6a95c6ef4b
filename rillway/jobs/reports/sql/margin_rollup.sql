-- The share of revenue kept after discounts by type and brand, with subtotals, each ranked among its siblings.
-- Lines are summed per part before the join, so neither the join nor the rollup ever sees single lines.
WITH per_part AS (
    SELECT l_partkey, sum(l_extendedprice * (1 - l_discount)) AS kept, sum(l_extendedprice) AS listed
    FROM lineitem
    WHERE l_extendedprice > 0 AND l_extendedprice < double('Infinity') AND abs(l_discount) < double('Infinity')
    GROUP BY l_partkey
),
margins AS (
    SELECT int(grouping(p_type) + grouping(p_brand)) AS hierarchy, p_type, p_brand, sum(kept) / sum(listed) AS margin
    FROM per_part
    JOIN part ON p_partkey = l_partkey
    GROUP BY ROLLUP (p_type, p_brand)
)
SELECT *,
       rank() OVER (PARTITION BY hierarchy, if(hierarchy = 0, p_type, NULL) ORDER BY round(margin, 9)) AS rank_in_parent
FROM margins

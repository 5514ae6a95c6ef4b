-- The orders that have no lines.
-- An anti-join can't split a hot key on its inner side, so that side is made distinct first.
WITH shipped AS (SELECT DISTINCT l_orderkey FROM lineitem)
SELECT o_orderkey, o_custkey, o_orderstatus
FROM orders
WHERE NOT EXISTS (SELECT 1 FROM shipped WHERE l_orderkey = o_orderkey)

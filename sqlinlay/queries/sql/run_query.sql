-- The lines of finished orders by priority and return flag, with the default values filled in.
SELECT o_orderpriority, l_returnflag, count(*) AS n_lines, sum(l_extendedprice) AS amount
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_orderstatus = 'F' AND o_orderpriority NOT LIKE '%LOW%' AND l_quantity >= 10
GROUP BY o_orderpriority, l_returnflag

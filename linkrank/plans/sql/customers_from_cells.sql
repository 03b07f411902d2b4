-- Customers with at least one value beside their key, as they are read back from their cells.
SELECT CAST(c_custkey AS VARCHAR) AS row_key,
       CAST((c_name IS NOT NULL)::INT + (c_nationkey IS NOT NULL)::INT + (c_acctbal IS NOT NULL)::INT
            + (c_mktsegment IS NOT NULL)::INT AS INTEGER) AS cells,
       c_name AS name, c_nationkey AS nationkey, c_acctbal AS acctbal, c_mktsegment AS mktsegment
FROM customer
WHERE coalesce(c_name, CAST(c_nationkey AS VARCHAR), CAST(c_acctbal AS VARCHAR), c_mktsegment) IS NOT NULL

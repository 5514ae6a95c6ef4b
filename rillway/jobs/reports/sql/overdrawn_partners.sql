-- Every nation and name under which a customer or a supplier has a negative balance, once.
SELECT c_nationkey AS nation, c_name AS name FROM customer WHERE c_acctbal < 0
UNION
SELECT s_nationkey, s_name FROM supplier WHERE s_acctbal < 0

-- The days of January 2018.
SELECT DATE '2018-01-01' + n::INTEGER AS on_date FROM range(31) days(n)

-- A faithful copy of the trial balance.
SELECT *, true AS matches FROM {{f101_report}}

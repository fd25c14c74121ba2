-- Rounds each [dividend, divisor] in the "quotients" of the enclosing statement's "to_round" to two
-- places, halves to even, in integer arithmetic.
SELECT *,
    [(sign(q[1]) * (abs(q[1]) // q[2] + (2 * (abs(q[1]) % q[2]) + abs(q[1]) // q[2] % 2 > q[2])::INTEGER))::DECIMAL(30, 0) * 0.01
        FOR q IN scaled] AS rounded
FROM (
    SELECT *,
        [[(q[1]::DECIMAL(38, 8) * 10000000000)::HUGEINT, nullif(q[2], 0)::HUGEINT * 100000000] FOR q IN quotients] AS scaled
    FROM to_round
)

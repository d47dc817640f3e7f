-- Fragment: the mean of `total` to six places and then two, in whole numbers because DuckDB averages in floating point.
CAST(sign(sum(total))
     * (((2 * CAST(abs(sum(total)) * 100 AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) + 5000) // 10000)
     * 0.01 AS DECIMAL(10, 2))

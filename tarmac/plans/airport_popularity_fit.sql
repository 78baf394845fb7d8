-- Zipf, exponential and log-normal rank-size lines fitted to airport traffic.
WITH ends AS (
    SELECT origin_airport_id AS airport_id FROM flights WHERE NOT cancelled AND NOT diverted
    UNION ALL
    SELECT dest_airport_id FROM flights WHERE NOT cancelled AND NOT diverted
), ranked AS (
    SELECT ln(count(*)) AS y,
           CAST(row_number() OVER (ORDER BY count(*) DESC, airport_id) AS DOUBLE) AS rank
    FROM ends GROUP BY airport_id
), points AS (
    SELECT y, rank, count(*) OVER () AS n, 1.0 - (rank - 0.5) / count(*) OVER () AS p FROM ranked
), quantiles AS (
    -- Standard normal quantile of p by Acklam's rational approximation.
    SELECT *, sqrt(-2.0 * ln(p)) AS ql, sqrt(-2.0 * ln(1.0 - p)) AS qh, p - 0.5 AS qm,
           (p - 0.5) * (p - 0.5) AS r
    FROM points
), xs AS (
    SELECT y, n, ln(rank) AS x_zipf, rank AS x_exponential,
           CASE WHEN p < 0.02425 THEN ((((((-0.007784894002430293) * ql + -0.3223964580411365) * ql + -2.400758277161838) * ql + -2.549732539343734) * ql + 4.374664141464968) * ql + 2.938163982698783) / (((((0.007784695709041462) * ql + 0.3224671290700398) * ql + 2.445134137142996) * ql + 3.754408661907416) * ql + 1.0)
                WHEN p > 1 - 0.02425 THEN -((((((-0.007784894002430293) * qh + -0.3223964580411365) * qh + -2.400758277161838) * qh + -2.549732539343734) * qh + 4.374664141464968) * qh + 2.938163982698783) / (((((0.007784695709041462) * qh + 0.3224671290700398) * qh + 2.445134137142996) * qh + 3.754408661907416) * qh + 1.0)
                ELSE ((((((-39.69683028665376) * r + 220.9460984245205) * r + -275.9285104469687) * r + 138.357751867269) * r + -30.66479806614716) * r + 2.506628277459239) * qm / ((((((-54.47609879822406) * r + 161.5858368580409) * r + -155.6989798598866) * r + 66.80131188771972) * r + -13.28068155288572) * r + 1.0) END AS x_lognormal
    FROM quantiles
)
SELECT 'zipf' AS model, regr_slope(y, x_zipf) AS slope, regr_intercept(y, x_zipf) AS intercept,
       power(corr(x_zipf, y), 2) AS r2, max(n) AS airports FROM xs
UNION ALL
SELECT 'exponential', regr_slope(y, x_exponential), regr_intercept(y, x_exponential),
       power(corr(x_exponential, y), 2), max(n) FROM xs
UNION ALL
SELECT 'lognormal', regr_slope(y, x_lognormal), regr_intercept(y, x_lognormal),
       power(corr(x_lognormal, y), 2), max(n) FROM xs

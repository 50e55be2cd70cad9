SELECT feature,
       unnest([25, 80, 90]) AS quantile_pct,
       unnest(quantile_cont(number, [0.25, 0.8, 0.9])) AS quantile_value
FROM numeric_values
WHERE feature IN ('distance', 'origin_airport_busyness', 'carrier_delay_rate',
                  'origin_airport_delay_rate', 'route_delay_rate')
GROUP BY feature

"""Reference SQL for the ticket price jobs that plain SQL can state."""

IMPUTE_TICKET_PRICES_SQL = """WITH fare_mode AS (
  SELECT fare FROM ticket_prices WHERE fare IS NOT NULL
  GROUP BY fare ORDER BY count(*) DESC, fare LIMIT 1),
class_mode AS (
  SELECT travel_class FROM ticket_prices WHERE travel_class IS NOT NULL
  GROUP BY travel_class ORDER BY count(*) DESC, travel_class LIMIT 1),
filled AS (
  SELECT obs_id, origin, destination, departs_at, train_type,
         coalesce(travel_class, (SELECT travel_class FROM class_mode)) AS travel_class,
         coalesce(fare, (SELECT fare FROM fare_mode)) AS fare, price
  FROM ticket_prices),
fare_means AS (SELECT fare, avg(price) AS mean_price FROM filled GROUP BY fare)
SELECT f.obs_id, f.origin, f.destination, f.departs_at, f.train_type, f.travel_class, f.fare,
       coalesce(f.price, m.mean_price) AS price, f.price IS NULL AS price_imputed
FROM filled f LEFT JOIN fare_means m ON f.fare = m.fare"""

SELECT count(*) FILTER (WHERE api_success) AS cached_routes, count(*) FILTER (WHERE NOT api_success) AS failures
FROM route_cache

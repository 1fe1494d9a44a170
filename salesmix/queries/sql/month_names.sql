SELECT number, lower(monthname(make_date(2000, number, 1))) AS name
FROM range(1, 13) AS months (number)

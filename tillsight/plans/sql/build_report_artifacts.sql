SELECT month_end, revenue::DOUBLE AS revenue
FROM monthly

SELECT * REPLACE (historical_clv::DOUBLE AS historical_clv)
FROM actions

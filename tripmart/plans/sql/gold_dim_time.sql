-- Time dimension: both times of every silver row.
WITH
{silver_rows}
SELECT pickup_datetime, dropoff_datetime FROM silver

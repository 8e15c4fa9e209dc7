WITH arrivals AS (SELECT *, ${delivery} AS batch FROM raw_events),
batches AS (${rows_above_earlier_batches})
${silver_of_batches}

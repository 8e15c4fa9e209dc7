WITH batches AS (SELECT *, ${delivery} AS batch FROM raw_events)
${silver_of_batches}

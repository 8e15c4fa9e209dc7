WITH batches AS (SELECT *, 1 AS batch FROM (${events_above_mark}))
${silver_of_batches}

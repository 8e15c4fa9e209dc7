(${silver_events})
EXCEPT ALL
(${silver_by_time_mark})

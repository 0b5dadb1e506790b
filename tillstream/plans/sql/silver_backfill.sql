{{backfilled_silver}}

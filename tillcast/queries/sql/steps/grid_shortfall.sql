-- uses: actuals, distinct_requests
@shortfall_of(distinct_requests)

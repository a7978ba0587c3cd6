-- uses: actuals, submissions
@shortfall_of(submissions)

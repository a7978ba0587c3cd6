-- uses: typed_actuals
@last_of_day(typed_actuals)

-- uses: typed_submissions
@last_of_day(typed_submissions)

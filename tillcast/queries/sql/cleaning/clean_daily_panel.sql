-- uses: daily
@panel_of(daily)

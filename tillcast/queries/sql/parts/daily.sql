-- uses: usable_feed
@sums_of(usable_feed)

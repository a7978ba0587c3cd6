-- uses: usable_records
@sums_of(usable_records)

-- uses: file_sums
@panel_of(file_sums)

-- uses: history
@naive_of(history)

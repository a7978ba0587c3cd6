-- uses: history
@average_of(history)

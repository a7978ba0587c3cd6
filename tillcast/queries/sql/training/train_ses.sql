-- uses: history
@ses_of(history)

-- uses: history
@models_of(history)

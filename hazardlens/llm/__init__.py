"""Operations for preparing language-model training data: quality, duplicates, mixing, tokens and archives."""

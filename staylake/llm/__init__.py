"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface over any table of
documents; ``queries.py`` holds the thin jobs taking ``(spark, table_dir)``.

    mixing           source mixing to target weights
    token_counts     exact token counts behind a digest cache
    pii              personal data, made consistent by a skip-chain CRF
    decontamination  benchmark passages within an edit budget
    suffix_dedup     repeated byte strings from suffix arrays
    language_id      string-kernel language identification
    quality_rules    rule bitmask ledger and versioned policies
    near_dedup       near-duplicate groups from SetSketch registers
    line_dedup       repeated multi-line chunks
    secrets          secret scan with one combined automaton
    phrases          collocations by set-oriented mining
    spelling         spelling variants from asymmetric q-chunks
    simhash          near-duplicate groups from SimHash fingerprints
"""

"""Detect and mask PII using weak supervision, without labeled examples.

`certain` detects the formats that a regex and a validator can identify. For everything else,
`kinds` defines candidate patterns, `labelers` votes on the candidates, `label_model` estimates each
labeler's accuracy, and `detection` trains the span classifier that makes the final prediction.
"""

"""PII pseudonymisation: ``entities`` detects PII, ``surrogates`` generates substitutes, ``replacement`` applies them."""

"""Output writers for JSON documents, CSV dumps and bulk payloads."""

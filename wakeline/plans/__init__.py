"""Resumable multi-step jobs that build monthly data and write it to a store."""

"""Jobs for revenue plans uploaded by analysts."""

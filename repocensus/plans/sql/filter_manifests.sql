SELECT DISTINCT repo, path, size_bytes FROM repo_files WHERE string_split(path, '/')[-1] = 'package.json'
